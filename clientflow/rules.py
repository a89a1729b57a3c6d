"""Product rules: which products count as banking, for activity and for money.

Two separate rule sets exist on purpose:

* the *activity* rule matches the raw, untrimmed product text against LIKE
  patterns (``%`` any run, ``_`` any single character) and also needs an
  approved, client-initiated transaction;
* the *money* rule compares the trimmed product with an exact list of banking
  codes and ignores who started the transaction.

Both compare case- and accent-insensitively through :func:`fold`.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese accented capitals and the plain letters they fold to, position by position.
ACCENTED = "ÁÀÂÃÉÊÍÓÔÕÚÜÇ"
PLAIN = "AAAAEEIOOOUUC"

# Activity patterns: a product must match one include pattern and no exclude pattern.
INCLUDE_PATTERNS = ("CARTAO_%", "%APORTE_MANUAL%", "PIX_%", "EMISSAO_BOLETO%", "PAGAMENTO_BOLETO%")
EXCLUDE_PATTERNS = ("%LINK%", "%RECEIVEMENT%", "%AUTO%", "%POS%")

# Banking product codes whose approved money goes to the banking totals.
BANKING_CODES = (
    "EMISSAO_BOLETO",
    "PAGAMENTO_BOLETO",
    "CARTAO_CREDITO",
    "CARTAO_DEBITO",
    "COFRINHO_APORTE_MANUAL",
    "COFRINHO_RESGATE_AUTO",
    "PIX_SALE",
    "PIX_TRANSFER_KEY",
    "PIX_TRANSFER_KEY_RECEIVEMENT",
)


def fold(col: Column) -> Column:
    """Upper-case and strip Portuguese accents, for case/accent-blind matching.

    Accented letters are never ASCII, so the character-by-character
    translation runs only on text holding a multi-byte character.
    """
    upper = F.upper(col)
    return F.when(F.octet_length(col) == F.char_length(col), upper).otherwise(
        F.translate(upper, ACCENTED, PLAIN)
    )


def _like(text: Column, pattern: str) -> Column:
    """``text LIKE pattern``, tried only on texts that hold the pattern's longest plain part.

    A pattern with ``_`` is matched as a regular expression, which few texts need.
    """
    if "_" not in pattern or "\\" in pattern:
        return text.like(pattern)
    return text.contains(max(re.split("[%_]", pattern), key=len)) & text.like(pattern)


@dataclass(frozen=True)
class ProductRules:
    include_patterns: tuple[str, ...] = INCLUDE_PATTERNS
    exclude_patterns: tuple[str, ...] = EXCLUDE_PATTERNS
    banking_codes: tuple[str, ...] = BANKING_CODES

    def matches_patterns(self, raw_product: Column, folded: Column | None = None) -> Column:
        """True when the (untrimmed) product passes the include and exclude patterns.

        ``folded`` may pass ``fold(raw_product)`` computed once in an earlier
        projection, so the nine tests share it.
        """
        folded = fold(raw_product) if folded is None else folded
        include = reduce(lambda a, b: a | b, [_like(folded, p) for p in self.include_patterns])
        exclude = reduce(lambda a, b: a | b, [_like(folded, p) for p in self.exclude_patterns])
        return include & ~exclude

    def activity(
        self, raw_product: Column, approved: Column, client_action: Column, folded: Column | None = None
    ) -> Column:
        """Silver's activity flag: approved, client-initiated and pattern-matched."""
        return approved & client_action & self.matches_patterns(raw_product, folded)

    def in_banking_list(self, stored_product: Column) -> Column:
        """Gold's money rule: the stored product is one of the banking codes."""
        return fold(stored_product).isin(list(self.banking_codes))


DEFAULT_RULES = ProductRules()
