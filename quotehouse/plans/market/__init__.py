"""Market reports on the stored quotes: prices, performance, rankings and indexes."""
