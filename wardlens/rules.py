"""Business labels and thresholds. Labels are persisted, so their spelling must not change."""

from dataclasses import dataclass

STATE_CODE = "35"
WINDOW_MONTHS = 12

# Capacity alerts.
CRITICAL = "Crítico"
ATTENTION = "Atenção"
ADEQUATE = "Adequado"
NO_PUBLIC_BEDS = "Sem leitos SUS"
NOT_APPLICABLE = "Não aplicável"
RAISED_ALERTS = (CRITICAL, ATTENTION)
EVALUATED_ALERTS = (CRITICAL, ATTENTION, ADEQUATE)
ALERTS = (CRITICAL, ATTENTION, ADEQUATE, NO_PUBLIC_BEDS, NOT_APPLICABLE)

# Length-of-stay profiles.
ACUTE = "Agudos"
ELEVATED_STAY = "Permanência elevada"
LONG_STAY = "Longa permanência"
NO_ADMISSIONS = "Sem internações"
STAY_PROFILES = (ACUTE, ELEVATED_STAY, LONG_STAY, NO_ADMISSIONS)

# Trend classes from steepest decline to steepest growth, and the upper bound (monthly change, in
# percent) of each class except the last.
TREND_CLASSES = ("Queda forte", "Queda", "Estavel", "Alta", "Alta forte")
TREND_CLASS_EDGES = (-1.0, -0.25, 0.25, 1.0)

# Cluster labels for the capacity pressure profiles.
REGIONAL_HOSPITAL_SEAT = "Sede de hospital regional"
PRESSURED_HUB = "Polo regional sob pressão"
PRESSURED_NETWORK = "Rede local pressionada"
IDLE_CAPACITY = "Capacidade ociosa"
SLACK_NETWORK = "Rede com folga"
BALANCED_NETWORK = "Rede local equilibrada"

# Labels for totals and missing values in a cross-tabulation.
TOTAL = "TOTAL"
UNKNOWN = "IGNORADO"


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for stay profiles (days, 2 decimals) and capacity alerts (percent, 1 decimal)."""

    elevated_stay: float = 8
    long_stay: float = 20
    attention_occupancy: float = 85
    critical_occupancy: float = 100
    days_in_window: int = 365
