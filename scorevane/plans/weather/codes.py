"""Groups of WMO weather codes."""

# Day types counted as features. Fog counts as rain and rime as snow; thunderstorms are excluded.
CODES_BY_DAY_TYPE = {
    "clear": (0,),
    "cloudy": (1, 2, 3),
    "rain_drizzle": (45, 51, 53, 55, 56, 57, 61, 63, 65, 66, 67, 80, 81, 82),
    "snow": (48, 71, 73, 75, 77, 85, 86),
}

# Thunderstorms, and other weather that can disrupt mobile connections.
STORM_CODES = (95, 96, 99)
DISRUPTIVE_CODES = (45, 48, 55, 56, 57, 63, 65, 66, 67, 73, 75, 80, 81, 82, 85, 86)

# Drizzle, rain, and rain or snow showers.
RAIN_CODES = (51, 53, 55, 56, 57, 61, 63, 65, 66, 67, 80, 81, 82, 85, 86)

# Human-readable description of each code.
CODE_DESCRIPTIONS = {
    0: "clear sky",
    1: "mainly clear",
    2: "partly cloudy",
    3: "overcast",
    45: "fog",
    48: "depositing rime fog",
    51: "light drizzle",
    53: "moderate drizzle",
    55: "dense drizzle",
    56: "light freezing drizzle",
    57: "dense freezing drizzle",
    61: "slight rain",
    63: "moderate rain",
    65: "heavy rain",
    66: "light freezing rain",
    67: "heavy freezing rain",
    71: "slight snowfall",
    73: "moderate snowfall",
    75: "heavy snowfall",
    77: "snow grains",
    80: "slight rain showers",
    81: "moderate rain showers",
    82: "violent rain showers",
    85: "slight snow showers",
    86: "heavy snow showers",
    95: "thunderstorm",
    96: "thunderstorm with slight hail",
    99: "thunderstorm with heavy hail",
}
