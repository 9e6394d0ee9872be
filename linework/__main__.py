"""``python -m linework``: see :mod:`linework.cli`."""

import sys

from linework.cli import main

sys.exit(main())
