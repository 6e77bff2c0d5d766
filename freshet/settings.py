"""Domain constants and default thresholds for flood-risk modelling."""

import datetime

# Month abbreviations used in the rain sheets, and the valid year range.
MONTH_NAMES = (
    "Jan",
    "Fev",
    "Mar",
    "Abr",
    "Mai",
    "Jun",
    "Jul",
    "Ago",
    "Set",
    "Out",
    "Nov",
    "Dez",
)
FIRST_YEAR = 1678
LAST_YEAR = 2261

# GeoJSON properties: substrings that identify a date, and district properties in priority order.
DATE_PROPERTY_MARKERS = ("DATA", "DT_")
DISTRICT_PROPERTIES = (
    "SUBPREF",
    "SUBPREFE",
    "SUBPREFEITURA",
    "NM_SUBPREF",
    "nm_subprefeitura",
)

# Default district for single-district jobs.
HOME_DISTRICT_STEM = "VELUMBR"

# Rule-based risk: daily rainfall lower bounds for classes 1 and 2, and labels for classes 0 to 2.
RISK_CUTS_MM = (20, 60)
RISK_LABELS = {
    0: "Sem risco",
    1: "Risco de Inundação Transitável",
    2: "Risco de Inundação Intransitável",
}
UNKNOWN_RISK_LABEL = "Desconhecido"

# Flood probability lower bounds for the second and third bands, and labels for all three bands.
BAND_CUTS = (0.1, 0.3)
BAND_NAMES = ("Baixa", "Moderada", "Alta")

# Minimum rainfall for a rainy day. The flood model trains on and scores rainy days only.
RAIN_MIN_MM = 5.0

# Time series features: lag offsets, rolling sum windows and antecedent precipitation index decay.
LAGS = {"chuva_lag1": 1, "chuva_lag2": 2, "chuva_lag3": 3}
SUMS = {"acum_3d": 3, "acum_7d": 7, "acum_30d": 30}
DECAY = 0.9

# Model features in training order.
EVENT_FEATURES = ("chuva_mm", *LAGS, *SUMS, "api", "mes", "dia_semana")
RISK_FEATURES = ("chuva_mm", *LAGS, "mes", "dia_semana")

# Train/test split and class rebalancing.
SEED = 42
TEST_SHARE = 0.3
CUTOFF = datetime.date(2024, 1, 1)
POSITIVE_SHARE = 0.2
MAX_POSITIVES_PER_NEGATIVE = 3

# Model hyperparameters.
FOREST_TREES = 300
FOREST_DEPTH = 30
STATION_BINS = 256
MAX_ITERATIONS = 1000
