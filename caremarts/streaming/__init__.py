"""Tables maintained incrementally with Structured Streaming.

No stream uses a watermark: stays can arrive weeks late or be redelivered at any time, and none
may be dropped. State therefore grows with the number of keys and is stored on disk, either in
RocksDB or in the persisted tables themselves.
"""
