"""Column names and fixed vocabularies of the wine-sample tables."""

from __future__ import annotations

# The eleven lab measurements, in file order, as stored in the sample tables.
MEASUREMENTS: tuple[str, ...] = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)

# The usual hand-picked subset of seven measurements used for clustering and PCA.
SELECTED: tuple[str, ...] = (
    "volatile_acidity",
    "residual_sugar",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "alcohol",
)

GRADE = "quality"

# Header names of a raw lab export, in file order: the eleven measurements as
# the lab spells them, then the grade. Each appears double-quoted in the header.
LAB_HEADER_NAMES: tuple[str, ...] = (
    "fixed acidity",
    "volatile acidity",
    "citric acid",
    "residual sugar",
    "chlorides",
    "free sulfur dioxide",
    "total sulfur dioxide",
    "density",
    "pH",
    "sulphates",
    "alcohol",
    "quality",
)

# Typed columns of a lab export row, by position: measurements then grade.
EXPORT_VALUES: tuple[str, ...] = MEASUREMENTS + (GRADE,)

SAMPLE_TABLE = "wine_samples"
INCOMING_TABLE = "incoming_samples"
TASTING_TABLE = "tasting_results"
LINES_TABLE = "sample_lines"
CENTRES_TABLE = "start_centres"
STYLES_TABLE = "cluster_styles"

# Declared schema of the graded sample table; the analyses read with it instead
# of trusting whatever schema the files carry.
SAMPLE_SCHEMA = (
    "sample_id bigint, winery_code string, wine_type string, "
    + ", ".join(f"{m} float" for m in MEASUREMENTS)
    + ", quality float, measured_at timestamp, loaded_at timestamp, lab_note string"
)

# Declared schema of a raw lab export row: the eleven measurements and the grade.
EXPORT_SCHEMA = ", ".join(f"`{c}` float" for c in EXPORT_VALUES)
