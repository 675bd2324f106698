"""Business rules and display labels shared by jobs and views. All ranges are inclusive."""

from datetime import date

# Waits above this many minutes are treated as data entry errors.
MAX_WAIT = 300

# Local hour ranges: the hours shown in charts, and the default opening hours for a backfill with no calendar.
CHART_HOURS = (8, 22)
BACKFILL_HOURS = (10, 18)

# Range of file dates to reload for a park with no configured backfill window.
DEFAULT_BACKFILL_WINDOW = (date(2026, 4, 1), date(2026, 4, 30))

# Defaults for an unknown park's time zone, a curated ride with no land, and a land missing from the source.
DEFAULT_TIMEZONE = "UTC"
OTHER_LAND = "Outros"
UNKNOWN_LAND = "N/A"

# Colour scale bounds, in minutes, for a whole day and for one heatmap cell.
DAILY_WAIT_SCALE = (20, 60)
HEATMAP_SCALE = (10, 90)

# Days with a mean wait below this many minutes are flagged as unusually quiet.
QUIET_DAY_WAIT = 17

# Portuguese display labels: crowd levels from lowest to highest, a closed ride, months and weekdays.
CROWD_LEVELS = ("Vazio", "Tranquilo", "Médio", "Movimentado", "Lotado")
CLOSED_LABEL = "Fechado"
ABOVE_TYPICAL = "Alta"
BELOW_TYPICAL = "Baixa"
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
WEEKDAY_NAMES = ("Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado", "Domingo")
