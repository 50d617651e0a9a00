"""Governed transforms: manifests with pinned inputs, the runner, the run ledger and ledger audits."""
