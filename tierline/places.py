"""Field lists of the place records served by the directory API."""

# The 17 record fields of a raw place record, in the order the API sends them.
RECORD_FIELDS = [
    "id", "name", "place_type", "address_1", "address_2", "address_3", "city",
    "state_province", "postal_code", "country", "longitude", "latitude",
    "phone", "website_url", "state", "street", "updated_at",
]

# Fields whose change makes a new version of a place: name through street.
TRACKED_FIELDS = RECORD_FIELDS[1:16]

# The record fields other than the id: name through updated_at.
CONTENT_FIELDS = RECORD_FIELDS[1:]

# Place categories the directory knows.
PLACE_TYPES = ["micro", "nano", "regional", "pub", "large", "planned", "bar",
               "contract", "shared", "closed"]

# Location hierarchy of the conformed table, coarse to fine, and its category.
CONFORMED_LEVELS = ["nm_country", "nm_state", "nm_city"]
CONFORMED_CATEGORY = "tp_place"
