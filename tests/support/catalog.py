"""Registry of the library's public queries, keyed by name."""

from inspect import getmembers, isfunction

from casetally.models import queries as models
from casetally.plans.cases import queries as cases
from casetally.plans.comments import queries as comments
from casetally.plans.drops import queries as drops
from casetally.plans.org import queries as org
from casetally.plans.queue import queries as queue
from casetally.plans.rates import queries as rates
from casetally.plans.weekly import queries as weekly

QUERIES = {
    name: function
    for module in (cases, weekly, rates, queue, comments, org, drops, models)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
