SELECT key, c AS modified FROM cur
