"""CLI entry point for ``python -m platemark`` and ``spark-submit``."""

from platemark.cli import main

raise SystemExit(main())
