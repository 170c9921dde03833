"""CLI entry point for ``python -m lakemart`` and ``spark-submit``."""

import sys

from lakemart.cli import main

sys.exit(main())
