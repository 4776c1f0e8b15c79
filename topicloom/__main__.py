"""Entry point for ``python -m topicloom`` and for ``spark-submit``."""

from topicloom.cli import main

if __name__ == "__main__":
    main()
