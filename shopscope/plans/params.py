"""Default parameters of the registered queries (a day inside the covered span, the
search example of the reporting service, and the change-log table of orders)."""

DAY = "2024-03-15"
ZONE = "UTC"
DIMENSION = "area"
KEYWORD = "手机"
FACET_FIELD = "user_age"
FACET_SIZE = 2
PAGE_NO = 2
PAGE_SIZE = 5
DATABASE = "shopdb"
TABLE = "order_info"
