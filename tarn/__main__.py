"""Entry point for ``python -m tarn`` and ``spark-submit``."""

import sys

from tarn.cli import main

sys.exit(main())
