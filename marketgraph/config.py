"""Default parameters of the jobs.

Every job takes these as arguments, so a deployment can change them without
editing code.
"""

# Sliding window over event time: one minute long, a new window every 30 s.
WINDOW_LENGTH = "1 minute"
WINDOW_SLIDE = "30 seconds"

# Watermark delay of the streaming metrics: late data older than this is dropped.
WATERMARK_DELAY = "2 minutes"
WATERMARK_DELAY_SECONDS = 120

# Back-pressure of the file stream source: files read per micro-batch.
MAX_FILES_PER_TRIGGER = 20

# Micro-batch cadence of the long-running streaming application.
TRIGGER_INTERVAL = "5 seconds"

# A longer pause between two actions of a user starts a new session.
SESSION_PAUSE_SECONDS = 1800

# Reporting page: vertices drawn in the bounded graph view, cities in the top list.
VIEW_VERTEX_CAP = 100
TOP_K = 10

# User actions on a listing, and the relationship of a seller offering a listing.
ACTIONS = ("AIME", "VOUT", "ACHAT")
LIKE, VOTE, PURCHASE = "AIME", "VOUT", "ACHAT"
OFFER = "PROPOSE"

# Vertex types of the interaction graph.
USER, SELLER, PRODUCT = "USER", "SELLER", "PRODUCT"

# Listing followed by the neighbourhood report when none is given.
DEFAULT_LISTING = "prod_0000000001"

# Largest number of large-star / small-star rounds before giving up.
MAX_COMPONENT_ROUNDS = 60
