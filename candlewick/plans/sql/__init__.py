"""DuckDB SQL that states, table by table, what the named queries return.

Each NAME.sql file here reads the landing tables as views of the same names
(market_hours, company_listings, ohlc_feed, news_feed) and returns the rows of the
query NAME. The tests run each statement in DuckDB and compare it with the Spark plan.
"""

from __future__ import annotations

import re
from importlib import resources

# Text counted as blank: empty, or only Unicode white space (tabs and no-break spaces
# included) and the information separators U+001C to U+001F, as an RE2 class.
BLANK_PATTERN = (
    r"[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*"
)

# A statement names a shared block of common table expressions as {{name}}, kept in
# _name.sql; the block is pasted in before the statement runs.
_BLOCK = re.compile(r"\{\{([a-z_]+)\}\}")


def _expand(text: str, blocks: dict[str, str]) -> str:
    def paste(match: re.Match) -> str:
        return _expand(blocks[match.group(1)], blocks)

    return _BLOCK.sub(paste, text).replace("{{BLANK}}", BLANK_PATTERN)


def statements() -> dict[str, str]:
    """Query name -> SQL text, for every statement in this package."""
    items = sorted(resources.files(__name__).iterdir(), key=lambda p: p.name)
    texts = {item.name[: -len(".sql")]: item.read_text(encoding="utf-8") for item in items if item.name.endswith(".sql")}
    blocks = {name[1:]: text for name, text in texts.items() if name.startswith("_")}
    return {name: _expand(text, blocks) for name, text in texts.items() if not name.startswith("_")}
