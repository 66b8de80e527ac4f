"""SQL expressions for great-circle distances and transport costs between stores."""

EARTH_RADIUS_KM = 6371

# Carrier rates: a base price per unit per km, an intercity surcharge, and distance-band multipliers
# given as (exclusive upper bound in km, factor).
PRICE_PER_KM = 2000
INTERCITY_FACTOR = 1.2
HAUL_FACTORS = ((100, 1.2), (500, 1.0))
LONG_HAUL_FACTOR = 0.5


def haversine_km(
    from_latitude: str, from_longitude: str, to_latitude: str, to_longitude: str
) -> str:
    """Compute the great-circle distance between two points given in degrees; null if any coordinate is null."""
    sin_half_dlat = f"sin((radians({to_latitude}) - radians({from_latitude})) / 2)"
    sin_half_dlon = f"sin((radians({to_longitude}) - radians({from_longitude})) / 2)"
    cos_lat_product = f"cos(radians({from_latitude})) * cos(radians({to_latitude}))"
    half_chord = f"sqrt(abs(pow({sin_half_dlat}, 2) + {cos_lat_product} * pow({sin_half_dlon}, 2)))"
    return f"{2 * EARTH_RADIUS_KM} * asin(IF({half_chord} > 1, 1D, {half_chord}))"


def unit_vector(latitude: str, longitude: str) -> tuple[str, str, str]:
    """Convert latitude and longitude in degrees to Cartesian coordinates on the unit sphere."""
    lat_rad = f"radians({latitude})"
    lon_rad = f"radians({longitude})"
    return (
        f"cos({lat_rad}) * cos({lon_rad})",
        f"cos({lat_rad}) * sin({lon_rad})",
        f"sin({lat_rad})",
    )


def unit_transport_cost(distance_km: str, from_city: str, to_city: str) -> str:
    """Compute the transport cost per unit. The intercity surcharge also applies if either city is null."""
    city_factor = f"IF({from_city} = {to_city}, 1D, {INTERCITY_FACTOR}D)"
    when_clauses = " ".join(
        f"WHEN {distance_km} < {km} THEN {factor}D" for km, factor in HAUL_FACTORS
    )
    return f"{PRICE_PER_KM} * {distance_km} * {city_factor} * CASE {when_clauses} ELSE {LONG_HAUL_FACTOR}D END"
