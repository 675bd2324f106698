"""CLI entry point for `python -m waitlens` and `spark-submit`."""

from waitlens.cli import main

if __name__ == "__main__":
    main()
