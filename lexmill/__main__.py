"""CLI entry point. Run with ``python -m lexmill`` or pass this file to spark-submit."""

import sys

from lexmill.cli import main

sys.exit(main())
