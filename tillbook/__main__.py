"""CLI entry point. Run `python -m tillbook` or pass this file to `spark-submit`."""

import sys

from tillbook.cli import main

sys.exit(main())
