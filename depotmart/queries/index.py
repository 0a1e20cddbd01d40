"""Query registry that maps names to the public functions of the query modules."""

import inspect

from depotmart.queries import (
    customers,
    demand,
    forecasts,
    ledger,
    mart,
    models,
    sheets,
    star,
)

QUERIES = {
    name: query
    for module in (ledger, sheets, star, customers, mart, demand, forecasts, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
