"""Column functions: text cleaning, prices, URLs and SKUs, XML field reading."""
