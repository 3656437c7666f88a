"""CLI entry point for `python -m logpulse` and `spark-submit`."""

from logpulse.cli import main

if __name__ == "__main__":
    main()
