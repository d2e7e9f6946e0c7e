"""Row-by-row Python reference implementations for jobs whose expected results cannot be expressed in SQL."""

from tests.expected import (
    business,
    clinical,
    collaboration,
    exchanges,
    imaging,
    plant,
    product,
    reading,
    records,
    surveys,
)

__all__ = [
    "business",
    "clinical",
    "collaboration",
    "exchanges",
    "imaging",
    "plant",
    "product",
    "reading",
    "records",
    "surveys",
]
