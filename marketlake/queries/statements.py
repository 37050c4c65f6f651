"""Reference SQL statements that define the expected result of each query."""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?: (.+?))?\}\}")


def render_sql(name: str, argument: str | None = None) -> str:
    """Render the DuckDB SQL template in `sql/{name}.sql`.

    Each `{{fragment}}` or `{{fragment argument}}` include is expanded recursively from the
    matching file in `sql/shared`, with `$1` replaced by the argument.
    """
    template = (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    template = template.replace("$1", argument or "").strip()
    return _INCLUDE_PATTERN.sub(
        lambda match: render_sql(f"shared/{match[1]}", match[2]), template
    )
