"""CLI entry point for `python -m hourline` and `spark-submit`."""

from hourline.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
