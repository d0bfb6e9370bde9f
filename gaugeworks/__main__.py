"""Entry point for ``python -m gaugeworks``."""

from gaugeworks.cli import main

main()
