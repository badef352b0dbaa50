"""Entry point for ``python -m starfit``. This file can also be passed to ``spark-submit``."""

from starfit.cli import main

if __name__ == "__main__":
    main()
