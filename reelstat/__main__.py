"""``python -m reelstat <job> <folder> [--output PATH]``."""

from reelstat.cli import main

main()
