"""Entry point for ``python -m leadtrail`` and ``spark-submit``."""

import sys

from leadtrail.cli import main

sys.exit(main())
