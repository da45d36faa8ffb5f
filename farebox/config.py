"""Business constants, grouped in frozen dataclasses so that every operator can take them as a
parameter while the defaults stay in one place."""

from __future__ import annotations

from dataclasses import dataclass

# The five columns every ticket table must have, in the order reports list them.
REQUIRED_TICKET_COLUMNS = ("from_stop", "to_stop", "time", "passenger_count", "fare")

# Name of the day column a ticket table may be partitioned by (the date of ``time``).
DAY_PARTITION = "trip_day"

# Texts that a raw upload uses for a missing value (the usual CSV missing-value tokens).
MISSING_TEXTS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# Complaint categories a rider may choose.
COMPLAINT_CATEGORIES = ("rude_behaviour", "ticket_issue", "unsafe_driving", "corruption", "other")

# Staff designations that map to a role of the same name; anything else becomes "viewer".
STAFF_DESIGNATIONS = ("driver", "conductor", "admin", "planner", "viewer")


@dataclass(frozen=True)
class DemandTiers:
    """Cut-offs for demand labels: strictly above ``high`` is high, strictly above ``medium`` is
    medium, everything else low."""

    high: int = 1000
    medium: int = 500


@dataclass(frozen=True)
class RevenueCostModel:
    """Cost model of the profitability report: a route's distance is its revenue divided by the
    network mean fare, times ``km_per_mean_fare``; cost is ``per_km`` per km plus ``fixed``."""

    km_per_mean_fare: float = 15.0
    per_km: float = 8.0
    fixed: float = 500.0


@dataclass(frozen=True)
class PassengerCostModel:
    """Cost model that charges a flat amount per passenger."""

    per_passenger: float = 15.0


@dataclass(frozen=True)
class MeanFareCostModel:
    """Cost model of the route economics: distance is the route's mean fare divided by
    ``fare_per_km``; cost is ``per_km`` per km plus ``fixed``."""

    fare_per_km: float = 2.5
    per_km: float = 8.0
    fixed: float = 500.0


@dataclass(frozen=True)
class OperatingCost:
    """Cost of the trips really run: ``per_km`` of route distance plus ``per_trip``."""

    per_km: float = 8.0
    per_trip: float = 500.0


@dataclass(frozen=True)
class MergeRules:
    """When two routes are worth merging: both under ``poor_load`` of their seats, their stops at most ``walk_km``
    apart at each end, and the merged route under ``full_load``. Of the passengers who have to walk a kilometre
    ``lost_per_km`` stay away."""

    poor_load: float = 0.5
    full_load: float = 0.9
    walk_km: float = 1.0
    lost_per_km: float = 0.2


@dataclass(frozen=True)
class FareSlabs:
    """Distance slabs of the bookable fare: (upper km bound inclusive, fare), then a per-km
    surcharge above the last bound."""

    slabs: tuple = ((5.0, 15.0), (10.0, 25.0), (20.0, 40.0), (30.0, 55.0))
    per_km_above: float = 2.0
    fare_per_km: float = 2.5


@dataclass(frozen=True)
class ScenarioModel:
    """Elasticities and fixed figures of the what-if projection."""

    fare_elasticity: float = 0.5
    frequency_elasticity: float = 0.3
    operating_cost: float = 500000.0
    utilization: float = 65.0


@dataclass(frozen=True)
class RecommendationRules:
    """Thresholds and constants of the three recommendation rules."""

    fare_n: int = 3
    fare_min_increase: float = 5.0
    fare_max_increase: float = 15.0
    fare_target_margin: float = 20.0
    fare_confidence: float = 0.85
    frequency_n: int = 2
    frequency_percentile: float = 0.75
    frequency_min_avg_passengers: float = 40.0
    frequency_increase: float = 25.0
    frequency_demand_gain: float = 7.5
    frequency_confidence: float = 0.78
    capacity_n: int = 2
    capacity_max_avg_passengers: float = 25.0
    capacity_current_seats: int = 50
    capacity_new_seats: int = 35
    capacity_margin_factor: float = 18.0
    capacity_profit_impact: float = 54000.0
    capacity_confidence: float = 0.82


@dataclass(frozen=True)
class BookingRules:
    """Constants of route and fare-based booking."""

    default_fare_per_seat: float = 30.0
    fare_per_km: float = 2.5
    zero_fare_distance_km: float = 12.0
    qr_prefix: str = "BUSQR"
    min_fare_amount: float = 10.0
    max_fare_amount: float = 500.0
    fare_amount_per_km: float = 2.0
    phone_length: int = 10
    bus_capacity: int = 50


@dataclass(frozen=True)
class TripPlan:
    """Shape of a crew member's day: trips, spacing, duration and load figures."""

    trips: int = 8
    first_departure: str = "06:00"
    spacing_min: int = 90
    duration_min: int = 45
    completed_trips: int = 3
    base_load_pct: int = 40
    peak_load_start_pct: int = 60
    peak_load_step_pct: int = 5
    peak_trip_first: int = 3
    peak_trip_last: int = 6
    terminus_a: str = "Velora Bus Station"
    terminus_b: str = "Korugudi Tech Park"
