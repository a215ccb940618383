"""Entry point for ``python -m cuadre`` and ``spark-submit``."""

from cuadre.cli import main

if __name__ == "__main__":
    main()
