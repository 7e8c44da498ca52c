"""Entry point for ``python -m tallywick``."""

from tallywick.cli import main

main()
