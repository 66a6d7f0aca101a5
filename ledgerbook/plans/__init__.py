"""Query plans over the detail layer and the marts."""
