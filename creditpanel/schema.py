"""Names of the statement export's columns and of the derived features.

The raw export declares 190 columns; ``column_dictionary`` carries the same
layout as a table.  The lists below are the column groups the jobs work on.
"""

from __future__ import annotations

KEY = "customer_ID"
DATE = "S_2"
ROW_ID = "row_id"
LOADED_AT = "loaded_at"
TARGET = "target"

# Balance columns aggregated per customer: B_1..B_33 and B_36..B_42 (no B_34, B_35).
BALANCE_COLUMNS = [f"B_{i}" for i in list(range(1, 34)) + list(range(36, 43))]

# Payment columns kept next to the balances.
PAYMENT_COLUMNS = ["P_2", "P_3", "P_4"]

# Numeric spend columns (S_2 is the statement date and is not a measure).
SPEND_COLUMNS = [
    "S_3", "S_5", "S_6", "S_7", "S_8", "S_9", "S_11", "S_12", "S_13", "S_15", "S_16",
    "S_17", "S_18", "S_19", "S_20", "S_22", "S_23", "S_24", "S_25", "S_26", "S_27",
]

# The 64 measures that are imputed: balance, payment and spend.
IMPUTED_COLUMNS = BALANCE_COLUMNS + PAYMENT_COLUMNS + SPEND_COLUMNS

# Balance columns whose observed (pre-imputation) counts are features.
COUNTED_COLUMNS = [
    "B_2", "B_3", "B_6", "B_8", "B_13", "B_15", "B_16", "B_17", "B_19", "B_20", "B_22",
    "B_25", "B_26", "B_27", "B_29", "B_30", "B_33", "B_37", "B_38", "B_39", "B_40",
    "B_41", "B_42",
]

# Integer and text columns of the raw export; every other measure is a double.
INTEGER_COLUMNS = ["B_31"]
TEXT_COLUMNS = [KEY, DATE, "D_63", "D_64"]

# Per-customer statistics, in the order the feature table lists them.
STATISTICS = ["mean", "median", "sum", "data_range", "iqr", "correlation"]

# Weight of a non-defaulter in the ranking metric, and the share of weight
# that makes up the "top" budget.
NEGATIVE_WEIGHT = 20
TOP_SHARE = 0.04

# Default seed for every random draw (imputation donors, splits, forests).
DEFAULT_SEED = 42


def feature_names(columns, statistics=STATISTICS):
    """``<column>_<statistic>`` for every column, statistics varying fastest."""
    return [f"{c}_{s}" for c in columns for s in statistics]


def count_names(columns=COUNTED_COLUMNS):
    return [f"{c}_count" for c in columns]


def split_feature(name, statistics=STATISTICS):
    """Split ``B_3_data_range`` into ``("B_3", "data_range")``.

    The longest registered statistic suffix wins, so names whose statistic
    contains an underscore are split correctly.
    """
    for stat in sorted(statistics, key=len, reverse=True):
        suffix = "_" + stat
        if name.endswith(suffix) and len(name) > len(suffix):
            return name[: -len(suffix)], stat
    raise ValueError(f"feature {name!r} does not end with a known statistic {statistics}")


# Declared layout of the raw statement export, in declared order (190 columns).
RAW_LAYOUT = """
customer_ID S_2 P_2 D_39 B_1 B_2 R_1 S_3 D_41 B_3 D_42 D_43 D_44 B_4 D_45 B_5 R_2 D_46 D_47 D_48 D_49 B_6 B_7
B_8 D_50 D_51 B_9 R_3 D_52 P_3 B_10 D_53 S_5 B_11 S_6 D_54 R_4 S_7 B_12 S_8 D_55 D_56 B_13 R_5 D_58 S_9 B_14
D_59 D_60 D_61 B_15 S_11 D_62 D_63 D_64 D_65 B_16 B_17 B_18 B_19 D_66 B_20 D_68 S_12 R_6 S_13 B_21 D_69 B_22
D_70 D_71 D_72 S_15 B_23 D_73 P_4 D_74 D_75 D_76 B_24 R_7 D_77 B_25 B_26 D_78 D_79 R_8 R_9 S_16 D_80 R_10 R_11
B_27 D_81 D_82 S_17 R_12 B_28 R_13 D_83 R_14 R_15 D_84 R_16 B_29 B_30 S_18 D_86 D_87 R_17 R_18 D_88 B_31 S_19
R_19 B_32 S_20 R_20 R_21 B_33 D_89 R_22 R_23 D_91 D_92 D_93 D_94 R_24 R_25 D_96 S_22 S_23 S_24 S_25 S_26 D_102
D_103 D_104 D_105 D_106 D_107 B_36 B_37 R_26 R_27 B_38 D_108 D_109 D_110 D_111 B_39 D_112 B_40 S_27 D_113
D_114 D_115 D_116 D_117 D_118 D_119 D_120 D_121 D_122 D_123 D_124 D_125 D_126 D_127 D_128 D_129 B_41 B_42
D_130 D_131 D_132 D_133 R_28 D_134 D_135 D_136 D_137 D_138 D_139 D_140 D_141 D_142 D_143 D_144 D_145
""".split()

# The 185 double measures, in declared order.
DOUBLE_MEASURES = [c for c in RAW_LAYOUT if c not in TEXT_COLUMNS and c not in INTEGER_COLUMNS]
