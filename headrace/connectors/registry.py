"""Registry of built-in sources, keyed by name."""

from headrace.connectors import (
    attribution,
    catalog,
    chat,
    clinical,
    crm,
    drive,
    experience,
    helpdesk,
    historian,
    imaging,
    mail,
    product,
    sales,
    shop,
    surveys,
    tombstones,
    web,
)
from headrace.plans.spec import Source

SOURCES: dict[str, Source] = {
    "attribution": attribution.TABLES,
    "catalog": catalog.TABLES,
    "chat": chat.TABLES,
    "clinical": clinical.TABLES,
    "crm": crm.TABLES,
    "drive": drive.TABLES,
    "experience": experience.TABLES,
    "helpdesk": helpdesk.TABLES,
    "imaging": imaging.TABLES,
    "mail": mail.TABLES,
    "product": product.TABLES,
    "sales": sales.TABLES,
    "shop": shop.TABLES,
    "surveys": surveys.TABLES,
    "tombstones": tombstones.TABLES,
    "web": web.TABLES,
}
