"""SQL identifier quoting for column and table names."""


def quoted(name: str) -> str:
    """Quote a name as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
