"""Financial reports on warehouse tables. Amounts are in minor units and are never summed across currencies."""
