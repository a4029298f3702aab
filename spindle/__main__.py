"""``python -m spindle``: run a named job (see ``spindle.cli``)."""

from spindle.cli import main

raise SystemExit(main())
