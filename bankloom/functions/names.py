"""Join keys for matching institution names that are formatted differently across sources."""

from pyspark.sql import Column

from bankloom.functions import ColumnOrName
from bankloom.functions.text import normalize_text, remove_pattern, replace_text, strip
from bankloom.model import GROUP_HEAD_MARKER, GROUP_REPORT_PATTERN


def bank_name_key(name: ColumnOrName = "nome") -> Column:
    """Remove the group head marker and surrounding whitespace from a name in the bank list."""
    return strip(replace_text(name, GROUP_HEAD_MARKER))


def employer_name_key(name: ColumnOrName = "nome") -> Column:
    """Strip surrounding whitespace from an employer's matched bank name."""
    return strip(name)


def group_name_key(name: ColumnOrName = "instituicao_financeira") -> Column:
    """Remove the group marker and surrounding whitespace from a name in a complaint report."""
    return strip(remove_pattern(name, GROUP_REPORT_PATTERN))


def normalize_bank_name(name: ColumnOrName = "nome") -> Column:
    """Uppercase a bank name and remove the group head marker, accents, spaces and punctuation."""
    return normalize_text(replace_text(name, GROUP_HEAD_MARKER))
