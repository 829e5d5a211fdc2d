"""Default job settings."""

from datetime import datetime

UNCATEGORIZED = "Uncategorized"
LANGUAGES = ("en",)
MIN_CONTENT_LENGTH = 100
MAX_DEPTH = 3

PAUSE_BEFORE_FETCH_SECONDS = 1
PAUSE_AFTER_FETCH_SECONDS = 2
FETCH_TIMEOUT_SECONDS = 10

# Default article timestamp for named queries, fixed so that results are reproducible.
RUN_TIME = datetime(2025, 3, 16)

# Default taxonomy: five agronomy categories and their keywords.
TAXONOMY = {
    "Cultivation": (
        "cultivation",
        "planting",
        "growth",
        "sowing",
        "harvesting",
        "agronomy",
    ),
    "Processing": (
        "processing",
        "extraction",
        "refining",
        "mill",
        "oil extraction",
        "fruit bunch",
    ),
    "Environmental Impact": (
        "environment",
        "biodiversity",
        "deforestation",
        "sustainability",
        "climate change",
        "impact",
    ),
    "Market Trends": (
        "market",
        "trends",
        "price",
        "trade",
        "economy",
        "production",
        "export",
    ),
    "Plantation Management": (
        "plantation",
        "management",
        "yield",
        "pests",
        "irrigation",
        "soil",
        "farm",
    ),
}

# Default host allowlist: publishers, research bodies and conservation groups.
TRUSTED_HOSTS = (
    "eos.com",
    "ourworldindata.org",
    "iucn.org",
    "farmonaut.com",
    "cabiagbio.biomedcentral.com",
    "sciencedirect.com",
    "ocl-journal.org",
    "frontiersin.org",
    "researchgate.net",
    "sustainablepalmoilchoice.eu",
    "pmc.ncbi.nlm.nih.gov",
    "intechopen.com",
    "epthinktank.eu",
    "onlinelibrary.wiley.com",
    "annualreviews.org",
    "cambridge.org",
    "nature.com",
    "fao.org",
    "mdpi.com",
    "aocs.org",
    "mongabay.com",
    "custommarketinsights.com",
    "iisd.org",
    "en.wikipedia.org",
    "earth.org",
    "zsl.org",
    "iopscience.iop.org",
    "unu.edu",
    "plos.org",
    "worldwildlife.org",
    "unl.edu",
    "academicjournals.org",
    "cifor.org",
    "conservation.org",
    "monash.edu",
    "doi.org",
)

# The most frequent function words (stop words) of each language supported by language detection.
FUNCTION_WORDS = {
    "de": "der die und den von zu das sich mit auf des für ist nicht im".split(),
    "en": "the of and to a in is that for it was on with be as by".split(),
    "es": "de la que el en y los se del las por un no con su una".split(),
    "fr": "de la le et les des en un du une que pour est qui dans par".split(),
}

# Candidate names for the category column, in priority order.
CATEGORY_COLUMN_NAMES = (
    "category",
    "categories",
    "cat",
    "tag",
    "tags",
    "topic",
    "topics",
    "label",
    "labels",
    "type",
    "types",
    "genre",
)
