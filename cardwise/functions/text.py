"""Message templates.

Templates carry tokens such as ``<bn>`` (bank name), ``<pql>`` (loan amount), ``<ir>`` (interest)
and ``<lef>`` (new limit). Replacement is literal: ``$`` and ``\\`` in values stay as they are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Template tokens and what fills them.
BANK_TOKEN = "<bn>"
LOAN_AMOUNT_TOKEN = "<pql>"
INTEREST_TOKEN = "<ir>"
NEW_LIMIT_TOKEN = "<lef>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def render_template(text: Column | str, values: Mapping[str, Column]) -> Column:
    """Replace each token of ``values`` in ``text`` literally; other tokens stay.

    When the text holds a token whose value is null or empty, the result is null, so a message
    is never sent with a hole in it.
    """
    src = _col(text)
    out = src
    missing = F.lit(False)
    for token, value in values.items():
        tok = F.lit(token)
        missing = missing | (F.contains(src, tok) & (value.isNull() | (value == F.lit(""))))
        out = F.replace(out, tok, F.coalesce(value, F.lit("")))
    return F.when(~missing, out)
