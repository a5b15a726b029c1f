"""Entry point for `python -m wardlens`."""

from wardlens.cli import main

raise SystemExit(main())
