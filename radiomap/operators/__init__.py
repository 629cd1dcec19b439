"""DataFrame operators: decoding, validation, grids, gateways, layers, surfaces."""
