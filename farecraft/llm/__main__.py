from farecraft.cli import main
from farecraft.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
