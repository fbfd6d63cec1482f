"""CLI entry point for ``python -m lotline`` and ``spark-submit``."""

import sys

from lotline.cli import main

sys.exit(main())
