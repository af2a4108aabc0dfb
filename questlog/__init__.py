"""questlog: Spark jobs that turn landed game-library responses into clean tables,
resolve every store app and console title to one catalog game, and learn each
person's ratings to rank the games they have not rated yet."""

__version__ = "0.1.0"
