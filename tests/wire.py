"""A small, independent proto3 reader and writer for MovieEvent, used as a brute-force check."""

EVENT_TYPES = ["VIEW_STARTED", "VIEW_FINISHED", "VIEW_PAUSED", "VIEW_RESUMED", "LIKED", "SEARCHED"]
DEVICES = ["MOBILE", "DESKTOP", "TV", "TABLET"]


class WireError(ValueError):
    pass


def _varint(buf, pos):
    result = shift = 0
    while True:
        if pos >= len(buf) or shift > 63:
            raise WireError("truncated varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, pos
        shift += 7


def _skip_group(buf, pos, number):
    while True:
        key, pos = _varint(buf, pos)
        fnum, wtype = key >> 3, key & 7
        if wtype == 4:
            if fnum != number:
                raise WireError("mismatched group end")
            return pos
        pos = _skip(buf, pos, fnum, wtype)


def _skip(buf, pos, fnum, wtype):
    if fnum == 0:
        raise WireError("field number 0")
    if wtype == 0:
        return _varint(buf, pos)[1]
    if wtype == 1:
        pos += 8
    elif wtype == 5:
        pos += 4
    elif wtype == 2:
        n, pos = _varint(buf, pos)
        pos += n
    elif wtype == 3:
        return _skip_group(buf, pos, fnum)
    else:
        raise WireError("bad wire type")
    if pos > len(buf):
        raise WireError("truncated")
    return pos


def _signed(v, bits):
    v &= (1 << 64) - 1
    if bits == 32:
        v &= 0xFFFFFFFF
        return v - (1 << 32) if v >= 1 << 31 else v
    return v - (1 << 64) if v >= 1 << 63 else v


def decode(buf):
    """Return the eight fields as a tuple, or raise WireError."""
    out = {1: "", 2: "", 3: "", 4: 0, 5: 0, 6: 0, 7: "", 8: 0}
    pos = 0
    while pos < len(buf):
        key, pos = _varint(buf, pos)
        fnum, wtype = key >> 3, key & 7
        if fnum in (1, 2, 3, 7) and wtype == 2:
            n, pos = _varint(buf, pos)
            if pos + n > len(buf):
                raise WireError("truncated string")
            try:
                out[fnum] = bytes(buf[pos:pos + n]).decode("utf-8")
            except UnicodeDecodeError as exc:
                raise WireError("bad utf-8") from exc
            pos += n
        elif fnum in (4, 5, 6, 8) and wtype == 0:
            v, pos = _varint(buf, pos)
            out[fnum] = _signed(v, 64 if fnum == 5 else 32)
        else:
            pos = _skip(buf, pos, fnum, wtype)
    et, dt = out[4], out[6]
    return (out[1], out[2], out[3], EVENT_TYPES[et] if 0 <= et < 6 else str(et), out[5],
            DEVICES[dt] if 0 <= dt < 4 else str(dt), out[7], out[8])


def _put_varint(v):
    v &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = v & 0x7F
        v >>= 7
        if v:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def encode(event_id, user_id, movie_id, event_type, ts, device, session, progress):
    """Canonical encoding: fields in number order, defaults omitted."""
    out = bytearray()
    for num, text in ((1, event_id), (2, user_id), (3, movie_id)):
        if text:
            data = text.encode("utf-8")
            out += _put_varint(num << 3 | 2) + _put_varint(len(data)) + data
    et = EVENT_TYPES.index(event_type) if event_type in EVENT_TYPES else int(event_type)
    if et:
        out += _put_varint(4 << 3) + _put_varint(et)
    if ts:
        out += _put_varint(5 << 3) + _put_varint(ts)
    dv = DEVICES.index(device) if device in DEVICES else int(device)
    if dv:
        out += _put_varint(6 << 3) + _put_varint(dv)
    if session:
        data = session.encode("utf-8")
        out += _put_varint(7 << 3 | 2) + _put_varint(len(data)) + data
    if progress:
        out += _put_varint(8 << 3) + _put_varint(progress)
    return bytes(out)
