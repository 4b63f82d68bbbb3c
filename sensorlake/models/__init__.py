"""Models fitted to the sensor matrix: classifiers, PCA, regime clustering and imputation."""
