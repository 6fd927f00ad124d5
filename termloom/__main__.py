"""Entry point for ``python -m termloom`` and ``spark-submit``."""

from termloom.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
