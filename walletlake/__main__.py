"""CLI entry point: ``python -m walletlake`` or ``spark-submit walletlake/__main__.py``."""

from walletlake.cli import main

raise SystemExit(main())
