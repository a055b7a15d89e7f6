"""CLI entry point for ``python -m airshed`` and ``spark-submit``."""

from airshed.cli import main

raise SystemExit(main())
