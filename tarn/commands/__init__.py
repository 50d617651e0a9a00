"""CLI subcommands. Each module's ``register`` function adds its subcommands to the parser."""
