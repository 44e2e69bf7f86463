"""DataFrame operators: latest values, the inbox, filters, ordering, events,
task judgements, work items and deployment inventories."""
