"""Entry point for `python -m starloom`; also usable as the spark-submit application file."""

from starloom.cli import main

if __name__ == "__main__":
    main()
