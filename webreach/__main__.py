"""``python -m webreach``: see ``webreach.cli``."""

from webreach.cli import main

raise SystemExit(main())
