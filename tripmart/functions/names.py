"""Identifier quoting for raw column names, which may contain dots, spaces or backticks."""


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
