"""The entry point for ``python -m shoptrail`` and for ``spark-submit``."""

import sys

from shoptrail.cli import main

sys.exit(main())
