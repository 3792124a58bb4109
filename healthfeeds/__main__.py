"""CLI entry point; also the application file to pass to spark-submit."""

import sys

from healthfeeds.cli import main

sys.exit(main())
