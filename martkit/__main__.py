"""``python -m martkit``: run a named job (see ``martkit.jobs``)."""

import sys

from martkit.jobs import main

sys.exit(main())
