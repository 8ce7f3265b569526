"""Load the user-maintained YAML configuration: a list of ``cities`` and the URLs of the ``services``."""

from pyspark.sql import SparkSession

from wattvane.errors import ConfigurationError, MissingTableError
from wattvane.sources.files import StoragePath


def is_config(path: str) -> bool:
    return str(path).endswith((".yaml", ".yml"))


def read_config(spark: SparkSession, path: str) -> dict:
    try:
        import yaml
    except ImportError as error:
        raise ConfigurationError(
            "Reading a YAML file needs the PyYAML package."
        ) from error
    config_path = StoragePath(spark, str(path))
    if not config_path.exists():
        raise MissingTableError(f"Configuration not found: {path}")
    config = yaml.safe_load(config_path.read_text())
    if not isinstance(config, dict):
        raise ConfigurationError(f"{path} holds no settings")
    return config
