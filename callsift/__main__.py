"""Entry point for ``python -m callsift`` and ``spark-submit``."""

from callsift.cli import main

if __name__ == "__main__":
    main()
