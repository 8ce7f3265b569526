"""CLI entry point for ``python -m wattvane`` and ``spark-submit``."""

import sys

from wattvane.cli import main

sys.exit(main())
