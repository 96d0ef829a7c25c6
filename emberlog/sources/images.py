"""Texture to PNG conversion, per payload inside Spark tasks.

Uncompressed 32-bit RGB(A) textures are converted (channels located by their bit
masks), and if wanted block-compressed ones (BC1 and BC3). Others and malformed
ones raise, and the caller reports them as conversion failures.
"""

from __future__ import annotations

import struct
import zlib

DDS_MAGIC = b"DDS "
HEADER_BYTES = 128  # magic plus the 124-byte texture header
PIXEL_FORMAT_OFFSET = 76  # pixel-format block inside the file
FLAG_ALPHA = 0x1
FLAG_FOURCC = 0x4
FLAG_RGB = 0x40


class UnsupportedTexture(ValueError):
    pass


def _channel(pixels, mask: int):
    import numpy as np

    if mask == 0:
        return None
    shift = (mask & -mask).bit_length() - 1
    width = bin(mask).count("1")
    values = (pixels & np.uint32(mask)) >> np.uint32(shift)
    if width == 8:
        return values.astype(np.uint8)
    return (values.astype(np.float64) * 255.0 / ((1 << width) - 1)).round().astype(np.uint8)


def block_colors(blocks, four: bool):
    """Pixels (block, 16, RGBA) of the colour part of blocks: two colours, and two bits for each pixel.

    The other two colours lie between them, at thirds. If the first colour isn't the greater one, they are instead the middle and
    transparent black, unless ``four`` colours are meant anyway.
    """
    import numpy as np

    ends = blocks[:, :4].copy().view("<u2").astype(np.uint32)
    red, green, blue = ends >> 11, ends >> 5 & 63, ends & 31
    # A channel of few bits is widened to 8 by repeating its top ones.
    wide = np.stack([red << 3 | red >> 2, green << 2 | green >> 4, blue << 3 | blue >> 2, np.full_like(red, 255)], -1)
    a, b = wide[:, 0], wide[:, 1]
    thirds = (ends[:, :1] > ends[:, 1:]) | four
    third = np.where(thirds, (2 * a + b) // 3, (a + b) // 2)
    fourth = np.where(thirds, (a + 2 * b) // 3, 0)
    palette = np.stack([a, b, third, fourth], 1).astype(np.uint8)
    codes = blocks[:, 4:8].copy().view("<u4") >> np.arange(0, 32, 2, dtype=np.uint32) & 3
    return np.take_along_axis(palette, codes[..., None].astype(np.int64), 1)


def block_alphas(blocks):
    """Alpha values (block, 16) of the alpha part of blocks: two values, and three bits for each pixel.

    The other six lie between them. If the first value isn't the greater one, four lie between them, and two are 0 and 255.
    """
    import numpy as np

    a, b = blocks[:, :1].astype(np.uint32), blocks[:, 1:2].astype(np.uint32)
    seven, five = np.arange(1, 7, dtype=np.uint32), np.arange(1, 5, dtype=np.uint32)
    ends = np.concatenate([((5 - five) * a + five * b) // 5, np.zeros_like(a), np.full_like(a, 255)], 1)
    palette = np.concatenate([a, b, np.where(a > b, ((7 - seven) * a + seven * b) // 7, ends)], 1)
    bits = (blocks[:, 2:8].astype(np.uint64) << np.arange(0, 48, 8, dtype=np.uint64)).sum(1, dtype=np.uint64)
    codes = bits[:, None] >> np.arange(0, 48, 3, dtype=np.uint64) & np.uint64(7)
    return np.take_along_axis(palette, codes.astype(np.int64), 1).astype(np.uint8)


def blocks_to_rgba(data: bytes, width: int, height: int, fourcc: bytes):
    """An RGBA array from blocks of 4 by 4 pixels, row by row from the top; what lies outside the image is dropped."""
    import numpy as np

    size = {b"DXT1": 8, b"DXT5": 16}.get(fourcc)
    if size is None:
        raise UnsupportedTexture(f"block-compressed texture {fourcc!r}")
    across, down = -(-width // 4), -(-height // 4)
    if len(data) < HEADER_BYTES + across * down * size:
        raise UnsupportedTexture("truncated block data")
    blocks = np.frombuffer(data, np.uint8, across * down * size, HEADER_BYTES).reshape(-1, size)
    pixels = block_colors(blocks[:, -8:], four=size == 16)
    if size == 16:
        pixels[..., 3] = block_alphas(blocks[:, :8])
    image = pixels.reshape(down, across, 4, 4, 4).transpose(0, 2, 1, 3, 4).reshape(4 * down, 4 * across, 4)
    return np.ascontiguousarray(image[:height, :width])


def dds_to_rgba(data: bytes, blocks: bool = False):
    """Width, height and an RGBA ``uint8`` array of an uncompressed 32-bit texture, or with ``blocks`` also of a compressed one."""
    import numpy as np

    if len(data) < HEADER_BYTES or data[:4] != DDS_MAGIC:
        raise UnsupportedTexture("not a complete texture header")
    size, _flags, height, width = struct.unpack_from("<4I", data, 4)
    if size != 124 or width == 0 or height == 0:
        raise UnsupportedTexture("bad texture header")
    pf_flags, fourcc, bits, rmask, gmask, bmask, amask = struct.unpack_from("<I4s5I", data, PIXEL_FORMAT_OFFSET + 4)
    if pf_flags & FLAG_FOURCC and blocks:
        return width, height, blocks_to_rgba(data, width, height, fourcc)
    if pf_flags & FLAG_FOURCC:
        raise UnsupportedTexture(f"block-compressed texture {fourcc!r}")
    if not pf_flags & FLAG_RGB or bits != 32:
        raise UnsupportedTexture(f"unsupported pixel format ({bits} bits)")
    need = HEADER_BYTES + width * height * 4
    if len(data) < need:
        raise UnsupportedTexture("truncated pixel data")
    pixels = np.frombuffer(data, dtype="<u4", count=width * height, offset=HEADER_BYTES)
    rgba = np.empty((height, width, 4), dtype=np.uint8)
    for i, mask in enumerate((rmask, gmask, bmask)):
        rgba[..., i] = _channel(pixels, mask).reshape(height, width)
    alpha = _channel(pixels, amask) if pf_flags & FLAG_ALPHA else None
    rgba[..., 3] = 255 if alpha is None else alpha.reshape(height, width)
    return width, height, rgba


def png_bytes(width: int, height: int, rgba) -> bytes:
    """PNG file of an RGBA image (8 bits per channel, no filtering)."""

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    raw = b"".join(b"\x00" + rgba[y].tobytes() for y in range(height))
    header = struct.pack(">2I5B", width, height, 8, 6, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw, 6)) + chunk(b"IEND", b"")


def dds_to_png(data: bytes) -> bytes:
    """PNG bytes of an uncompressed 32-bit texture (raises on other textures)."""
    width, height, rgba = dds_to_rgba(data)
    return png_bytes(width, height, rgba)
