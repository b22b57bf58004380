"""Web shop jobs: star schema, marts, daily pipeline, monitors and customer models.

The *current* state of an order, customer or product is its latest record in the change feed.
Metrics include orders of every status, including cancelled. A *member* is a non-deleted customer.
"""
