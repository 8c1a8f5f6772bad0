"""The queries' results stated as plain DuckDB SQL, which the tests compare them with.

The SQL is literal where the queries are built for scale: it compares all pairs of rows and gives
whole owners to window functions. `${name}` stands for the text of the file `name.sql`.
"""

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """The statement in `<name>.sql`, with the statements that it builds on filled in."""
    text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda part: f"({load_sql(part[1])})", text)


def has_sql(name: str) -> bool:
    """Whether a statement of this name exists."""
    return files(__name__).joinpath(f"{name}.sql").is_file()
