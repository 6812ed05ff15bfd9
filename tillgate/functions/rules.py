"""Declarative validation rules and advisory checks that callers can add, drop and reorder."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

# Values of reject_reason: the sentinel for accepted rows and the prefix of every rejection reason.
ACCEPTED = "-"
REASON_PREFIX = "Rejected due to Invalid "

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ZIP_PATTERN = r"^[0-9]{5}\z"


@dataclass(frozen=True)
class Rule:
    """A validation rule that rejects cleaned rows matching the SQL predicate ``fails_when``."""

    name: str
    fails_when: str

    @property
    def reason(self) -> str:
        return REASON_PREFIX + self.name

    @property
    def counter(self) -> str:
        """The name of the column that counts or flags this rule's failures."""
        return "bad_" + re.sub(r"\W+", "_", self.name.lower())

    def fails(self) -> Column:
        """Return a non-null failure flag. A row passes if the predicate evaluates to null."""
        return expr(f"coalesce(({self.fails_when}), false)")


@dataclass(frozen=True)
class Check:
    """A data quality check that measures accepted rows without rejecting any. A row may be neither valid nor invalid."""

    label: str
    valid_counter: str
    valid_when: str
    invalid_counter: str
    invalid_when: str

    def as_rule(self) -> Rule:
        """Return a rule that rejects the rows this check counts as invalid."""
        return Rule(self.label, self.invalid_when)


AMOUNT_RULE = Rule(
    "Amount",
    "amount IS NULL OR (amount < 0 AND errors IS DISTINCT FROM 'Insufficient Balance')",
)
CLIENT_RULE = Rule("client_id", "client_id IS NULL")
DATE_RULE = Rule("Date", f"date IS NULL OR date NOT RLIKE r'{DATE_PATTERN}'")
CARD_RULE = Rule("card_id", "card_id IS NULL")
RULES = (AMOUNT_RULE, CLIENT_RULE, DATE_RULE, CARD_RULE)

CHIP_CHECK = Check(
    label="Chip",
    valid_counter="with_chip",
    valid_when="use_chip IS NOT NULL",
    invalid_counter="no_chip",
    invalid_when="use_chip IS NULL",
)
ZIP_CHECK = Check(
    label="ZipCode",
    valid_counter="good_zip",
    valid_when=f"zip RLIKE r'{ZIP_PATTERN}'",
    invalid_counter="bad_zip",
    invalid_when=f"zip IS NULL OR zip NOT RLIKE r'{ZIP_PATTERN}'",
)
STATE_CHECK = Check(
    label="Merchant State",
    valid_counter="with_state",
    valid_when="merchant_state IS NOT NULL OR merchant_city = 'ONLINE'",
    invalid_counter="no_state",
    invalid_when="merchant_state IS NULL AND merchant_city <> 'ONLINE'",
)
CHECKS = (CHIP_CHECK, ZIP_CHECK, STATE_CHECK)

# The default rules, followed by the advisory checks enforced as rules.
STRICT_RULES = (
    *RULES,
    STATE_CHECK.as_rule(),
    ZIP_CHECK.as_rule(),
    CHIP_CHECK.as_rule(),
)


def reject_reason(rules: Sequence[Rule] = RULES) -> Column:
    """Return the reason for the first rule a cleaned row fails, or ``ACCEPTED`` if it passes all rules."""
    return coalesce(*[when(rule.fails(), rule.reason) for rule in rules], lit(ACCEPTED))


def is_accepted() -> Column:
    return col("reject_reason") == ACCEPTED
